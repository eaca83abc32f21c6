"""Jobs over the input tables: each function takes a session and the folder of
input tables and returns a DataFrame."""
