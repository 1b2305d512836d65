"""Registry of CLI jobs, grouped by help section. Each command is named after its function."""

from __future__ import annotations

from dunlake.identity import clusters, fuzzy
from dunlake.kpis import category, customer
from dunlake.models import anomalies, channels, forecast, propensity, segments
from dunlake.models.promises import promise_kept_scores
from dunlake.models.recovery import expected_recovery_amounts
from dunlake.plans import (
    audited,
    generic,
    gold,
    incremental,
    ingest,
    master,
    publish,
    refresh,
    retention,
    silver,
    star,
)
from dunlake.quality import census, delivery, keys, quarantine, reconciliation, status
from dunlake.reports.contacts import cadence, compliance, impact, reach
from dunlake.reports.customers import overview, statements, worklist
from dunlake.reports.debts import delinquency, exposure, ledger, recovery
from dunlake.reports.payments import allocation, cash, promises, reversals
from dunlake.streaming import jobs as streams

COMMAND_GROUPS = {
    "Building and publishing the lake": (
        publish.refresh_and_publish,
        refresh.refresh_lake,
        publish.register_gold,
        publish.snapshot_gold,
        audited.audit_and_publish,
        audited.publication_log,
        star.dashboard_star_schema,
        gold.count_gold_rows,
        ingest.ingest_raw_folder,
        generic.deduplicate_bronze,
        generic.ingest_and_deduplicate,
        generic.generic_bronze_to_silver,
        incremental.merge_extracts,
        master.update_customer_master,
        retention.erase_expired_customers,
    ),
    "Single tables": (
        silver.silver_clientes,
        silver.silver_deuda,
        silver.silver_pagos,
        silver.silver_gestiones,
        silver.silver_productos,
        silver.silver_promesas,
        generic.silver_generic_table,
        gold.kpi_cliente,
        gold.kpi_deuda_categoria,
        gold.audit_gold_outputs,
        customer.kpi_cliente_deduplicated,
        customer.customer_fact_rollups,
        category.join_debt_product,
    ),
    "Data quality": (
        keys.audit_null_keys,
        keys.duplicate_id_audit,
        keys.referential_integrity_audit,
        census.parse_date_multi,
        census.normalize_code_census,
        census.profile_silver_columns,
        reconciliation.gold_debt_reconciliation,
        status.stale_status_audit,
        delivery.normalize_csv_headers,
        delivery.infer_csv_schemas,
        quarantine.quarantine_rejected_rows,
        quarantine.quarantine_malformed_csv_lines,
    ),
    "Debts": (
        ledger.debt_balances,
        exposure.debt_aging_by_category,
        exposure.top_debtors_by_category,
        exposure.approx_debt_quantiles,
        recovery.recovery_by_category_status,
        recovery.recovery_vintage_curves,
        recovery.time_to_first_payment,
        delinquency.delinquency_roll_rates,
        delinquency.delinquency_settlement_outlook,
    ),
    "Customers": (
        overview.portfolio_summary,
        overview.balance_concentration_deciles,
        overview.changes_since,
        statements.customer_running_balance,
        worklist.collection_worklist,
        clusters.customer_identity_clusters,
        fuzzy.customer_fuzzy_matches,
    ),
    "Payments and promises": (
        cash.daily_collections_calendar,
        cash.suspected_double_payments,
        reversals.payment_reversal_matches,
        allocation.payment_allocation_oldest_first,
        promises.promise_fulfilment,
    ),
    "Contacts": (
        compliance.contact_frequency_breaches,
        compliance.contacts_without_arrears,
        cadence.contact_episodes,
        cadence.contact_outcome_transitions,
        impact.payment_contact_attribution,
        impact.channel_effectiveness,
        impact.collection_funnel_monthly,
        reach.approx_customers_reached,
        reach.approx_most_contacted_customers,
    ),
    "Models": (
        propensity.payment_propensity_scores,
        promise_kept_scores,
        expected_recovery_amounts,
        segments.customer_segments,
        forecast.daily_collections_forecast,
        channels.next_best_channel,
        anomalies.payment_anomaly_scores,
    ),
    "Streams": (
        streams.stream_to_silver,
        streams.stream_distinct_rows,
        streams.stream_customer_balances,
        streams.stream_category_debt,
        streams.stream_contact_activity,
        streams.stream_promise_matches,
        streams.streamed_table,
    ),
}

COMMANDS = {job.__name__: job for jobs in COMMAND_GROUPS.values() for job in jobs}
