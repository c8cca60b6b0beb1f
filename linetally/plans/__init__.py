"""Jobs: each takes a session and the input data folder and returns a DataFrame."""
