SELECT DISTINCT * FROM gestiones_cobranza
