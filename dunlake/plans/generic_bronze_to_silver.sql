SELECT 'clientes' AS table_name, count(*) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM clientes)) AS rows_out,
       'customer_id,dni,nombre,telefono,direccion,fecha_registro' AS column_names
FROM clientes
UNION ALL
SELECT 'deuda' AS table_name, count(*) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM deuda)) AS rows_out,
       'debt_id,customer_id,product_id,monto_deuda,fecha_vencimiento,estado' AS column_names
FROM deuda
UNION ALL
SELECT 'pagos' AS table_name, count(*) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM pagos)) AS rows_out,
       'payment_id,debt_id,customer_id,monto_pago,fecha_pago' AS column_names
FROM pagos
UNION ALL
SELECT 'productos' AS table_name, count(*) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM productos)) AS rows_out,
       'product_id,producto,categoria' AS column_names
FROM productos
UNION ALL
SELECT 'gestores' AS table_name, count(*) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM gestores)) AS rows_out,
       'gestor_id,nombre,equipo,fecha_ingreso,activo' AS column_names
FROM gestores
UNION ALL
SELECT 'gestiones_cobranza' AS table_name, count(*) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM gestiones_cobranza)) AS rows_out,
       'gestion_id,customer_id,resultado,canal,fecha_gestion' AS column_names
FROM gestiones_cobranza
UNION ALL
SELECT 'promesas_pago' AS table_name, count(*) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM promesas_pago)) AS rows_out,
       'promesa_id,customer_id,debt_id,monto_prometido,fecha_promesa' AS column_names
FROM promesas_pago
UNION ALL
SELECT 'dim_calendario' AS table_name, count(*) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_calendario)) AS rows_out,
       'fecha,anio,mes,dia_semana,es_habil' AS column_names
FROM dim_calendario
