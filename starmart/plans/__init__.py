"""Star loads, the star build and its checks, and the reports."""
