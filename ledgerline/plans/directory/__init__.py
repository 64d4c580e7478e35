"""Access rights analysis based on an export of the company directory."""
