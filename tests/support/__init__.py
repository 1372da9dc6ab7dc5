"""Test helpers: pure-Python reference ciphers, synthetic tables and row comparison."""
