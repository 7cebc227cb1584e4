"""Read-only reports over facts, profiles and labels."""
