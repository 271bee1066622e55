"""File discovery and source readers."""
