"""Sources: export files, partner files, the payment topic, the ledger and the account register."""
