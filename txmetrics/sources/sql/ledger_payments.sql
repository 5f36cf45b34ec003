-- The ledger transactions whose amount can be added up.
SELECT * FROM ledger_transactions WHERE isfinite(amount)
