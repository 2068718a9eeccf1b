"""Reading stored study tables, lookup lists, saved server responses, and delimited output."""
