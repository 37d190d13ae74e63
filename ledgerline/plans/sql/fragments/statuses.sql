('INICIADA', 'APROVADA', 'CANCELADA', 'REEMBOLSADA')
