"""Database-level replication plans, composed from the operators."""
