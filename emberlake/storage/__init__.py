"""Table storage: file layout, publishing and appends."""
