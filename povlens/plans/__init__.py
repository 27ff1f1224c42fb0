"""Table builds and analytical queries as DataFrame plans."""
