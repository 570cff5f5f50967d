"""Reading and writing the log and its side tables, plus versioned stores."""
