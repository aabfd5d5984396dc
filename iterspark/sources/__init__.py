"""Readers that parse raw line tables into clean ones and quarantine the rest."""
