"""Jobs: folder-level queries and the stored, restartable batch runs."""
