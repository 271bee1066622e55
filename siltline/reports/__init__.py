"""Read-only reports on the health of files, loads, keys and payloads.

Each takes a session and a data folder and returns its result.
"""
