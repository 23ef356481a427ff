"""DataFrame operators shared across query plans."""
