"""Relational building blocks composed by the domain plans."""
