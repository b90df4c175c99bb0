"""Registry of user-facing jobs, grouped by topic."""

from subferry.matching import duplicates, links, names
from subferry.models import connection_type, disconnection
from subferry.plans import accounts as account_tables
from subferry.plans import (
    access,
    billing_history,
    bills,
    catalog,
    clients,
    go_live,
    live_repairs,
    live_wide,
    logins,
    migration,
    repairs,
    resume,
    screening,
    waves,
    wide,
    wide_catalog,
)
from subferry.reports import (
    accounts,
    billing,
    contacts,
    cutover,
    ledger,
    lookups,
    parsing,
    profiling,
    subscriptions,
)
from subferry.sources import csv_files, live, sqlite_files, target
from subferry.streaming import (
    contact_events,
    daily_billing,
    loads,
    monitor,
    unpaid_bills,
)

JOBS_BY_TOPIC = {
    "in and out": [
        sqlite_files.ingest_databases,
        csv_files.ingest_client_csv,
        live.snapshot_database,
        bills.bill_extract,
        target.published_table,
        go_live.publish_to_database,
        live_repairs.prepare_repairs,
        live_repairs.publish_repairs,
    ],
    "normalised migration": [
        migration.migrate_subscribers,
        migration.migration_summary,
        catalog.import_servers,
        catalog.import_plans,
        catalog.import_groupings,
        clients.import_clients,
        clients.import_client_children,
        clients.import_log,
        waves.migrate_selected_servers,
        waves.undo_wave,
        waves.migration_rollback,
        billing_history.migrate_bills,
        resume.migrate_in_batches,
        resume.migrate_resume,
    ],
    "wide migration": [
        wide.migrate_wide,
        live_wide.migrate_wide_database,
        live_wide.live_wide_subscriptions,
        wide.wide_upsert_changes,
        wide_catalog.seeded_plan_load,
        wide_catalog.seeded_grouping_load,
        wide_catalog.seeded_server_load,
        wide.wide_to_normalised,
    ],
    "logins": [
        logins.provision_web_users,
        logins.migrate_then_provision,
        logins.initial_password_hashes,
        logins.login_contact_sync,
        access.login_access_repair,
    ],
    "contact data": [
        contacts.contact_audit,
        contacts.contact_quality_rollup,
        contacts.unreachable_accounts,
        contacts.contact_number_parts,
        contacts.phone_rule_disagreement,
        contacts.contact_recovery,
    ],
    "before migrating": [
        screening.client_rejects,
        screening.plan_rejects,
        parsing.plan_field_parse,
        parsing.entry_date_parse,
        parsing.name_encoding_repair,
        lookups.profile_plan_matches,
        lookups.profile_plan_suggestions,
        lookups.lookup_default_report,
        profiling.client_column_profile,
        profiling.value_shape_profile,
        profiling.approx_distinct_contacts,
        profiling.frequent_contact_values,
        cutover.migration_waves,
    ],
    "accounts": [
        account_tables.account_surrogate_ids,
        account_tables.golden_account_record,
        account_tables.account_history,
        accounts.first_last_conflicts,
        accounts.account_number_variants,
        accounts.network_identity_conflicts,
        accounts.weak_password_counts,
        names.similar_subscriber_pairs,
        links.linked_account_groups,
        duplicates.duplicate_match_model,
        duplicates.duplicate_match_weights,
        duplicates.duplicate_merge_plan,
        connection_type.connection_type_imputation,
        disconnection.disconnection_risk,
    ],
    "billing": [
        ledger.balance_reconciliation,
        ledger.account_statement,
        ledger.receivables_aging,
        ledger.reprinted_documents,
        billing.monthly_billing_by_plan,
        billing.billing_gaps,
        billing.orphan_bill_relink,
        billing.plan_price_check,
        billing.approx_bill_quantiles,
    ],
    "after migrating": [
        cutover.migration_reconciliation,
        cutover.changes_since_cutover,
        cutover.verification_sample,
        subscriptions.target_integrity_check,
        subscriptions.subscription_overview,
        subscriptions.monthly_signups,
        subscriptions.top_plans_by_server,
        repairs.default_plan_repair,
        repairs.detail_contact_backfill,
        repairs.subscription_catch_up,
    ],
    "streams": [
        loads.insert_arriving_clients,
        loads.upsert_arriving_clients,
        loads.provision_arriving_details,
        contact_events.audit_arriving_contacts,
        monitor.monitor_arriving_clients,
        daily_billing.total_arriving_documents,
        unpaid_bills.track_arriving_bills,
        unpaid_bills.unpaid_bills,
    ],
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}
