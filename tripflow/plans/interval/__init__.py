"""The daily trip report, loaded one time window at a time."""
