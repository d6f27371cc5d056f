"""Reading landed tables and the extract CSV; writing, publishing, replacing and merging tables."""
