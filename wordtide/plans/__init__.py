"""Reports and jobs: each function takes the session and the tables folder and returns a DataFrame."""
