"""Reconciliation of GMV with the ledger, the transaction costs and the header totals."""
