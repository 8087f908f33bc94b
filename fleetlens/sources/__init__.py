"""Reading stored tables and landed CSV lines; writing the store."""
