"""Row-level column expressions for text, token lists and topic mixtures."""
