"""Entity resolution jobs that match accounts by person or household before each becomes a separate subscription."""
