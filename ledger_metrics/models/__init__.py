"""Models trained on the ledger, stored as small tables and scored with column expressions."""
