"""Table storage and report export."""
