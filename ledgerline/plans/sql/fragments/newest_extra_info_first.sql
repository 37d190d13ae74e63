transaction_datetime DESC, subsidiary DESC NULLS LAST, transaction_date DESC
