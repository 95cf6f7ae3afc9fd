"""Writers for messages, Bronze, Gold and tables that change over time."""
