SELECT * FROM silver_pagos
