"""DataFrame operators: each takes a DataFrame and returns a DataFrame or small fitted state."""
