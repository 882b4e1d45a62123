"""Bronze, Silver and Gold layers for the commissions that a phone operator pays its dealers."""

__version__ = "0.1.0"
