"""Reading raw files and lookups; writing result tables."""

from loanlens.sources.tables import LoanTables
from loanlens.sources.store import TableStore, shared_folder

__all__ = ["LoanTables", "TableStore", "shared_folder"]
