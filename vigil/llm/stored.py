"""Intermediate tables in the folder that the whole cluster shares."""

from vigil.session import stored

__all__ = ["stored"]
