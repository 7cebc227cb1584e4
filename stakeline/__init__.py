"""User-lifecycle analytics for a betting platform: from messy CSV exports to a published, labelled user overview."""

__version__ = "0.1.0"
