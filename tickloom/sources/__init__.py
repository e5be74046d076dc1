"""Data sources: recorded tables, shipped log files, inbox directories and live sockets."""
