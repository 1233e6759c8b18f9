"""Warehouse jobs: table registration, catalog inventory and external data sharing."""
