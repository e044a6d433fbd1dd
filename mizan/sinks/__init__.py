"""Writers for report tables, CSV exports and run history."""
