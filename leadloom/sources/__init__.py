"""Readers and writers for landing files, stored tables and report directories."""
