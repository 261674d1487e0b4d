"""Registry of jobs (run on a data folder) and streams (run on live input), keyed by name."""

from bookend.plans import (
    audit,
    backlog,
    health,
    ingest,
    integrity,
    latency,
    lifecycle,
    links,
    matching,
    models,
    offsets,
    recovery,
    repair,
    service,
    sketches,
    stages,
    triage,
)
from bookend.streaming import (
    archive,
    consumers,
    correlator,
    disorder,
    expiry,
    loop,
    monitors,
    relay,
    retries,
)
from bookend.streaming import service as service_streams

_JOBS = (
    ingest.ingest_requests,
    ingest.ingest_responses,
    ingest.dead_letters,
    ingest.repartition_requests,
    stages.rekey,
    stages.booking_requests,
    stages.acknowledge,
    stages.confirmations,
    matching.correlate,
    matching.pending_requests,
    matching.orphan_responses,
    matching.superseded_requests,
    matching.reconcile_live_with_replay,
    service.forward_booking_requests,
    service.publish_confirmations,
    service.round_trip,
    service.correlation_service_backfill,
    service.strict_correlation_gate,
    recovery.publish_store_changelog,
    recovery.restore_pending_store,
    recovery.resume_from_commits,
    recovery.merge_pending_table,
    recovery.export_pending_changes,
    repair.redrive_dead_letters,
    repair.rematch_early_responses,
    repair.suggest_orphan_matches,
    repair.resend_stale_requests,
    repair.restate_late_arrivals,
    audit.audit_taps,
    audit.audit_consumed,
    audit.audit_offsets,
    audit.audit_produced,
    audit.strip_type_header,
    audit.audit_sample,
    offsets.offset_gaps,
    offsets.consumer_lag,
    offsets.commit_delay,
    offsets.commit_rewinds,
    offsets.send_failures_and_losses,
    integrity.double_bookings,
    integrity.key_body_mismatches,
    integrity.crossed_confirmations,
    integrity.split_keys,
    integrity.schema_drift,
    integrity.reconcile_published_outputs,
    latency.latency_percentiles,
    latency.deadline_attainment,
    latency.answer_time_curve,
    backlog.pending_aging,
    backlog.backlog_peaks,
    backlog.daily_control_totals,
    lifecycle.payment_lifecycle,
    lifecycle.booking_state_history,
    lifecycle.retry_effectiveness,
    lifecycle.flow_transitions,
    health.partition_hot_keys,
    health.lateness_profile,
    health.producer_clock_skew,
    health.traffic_anomalies,
    health.failure_incidents,
    sketches.approx_distinct_payments,
    sketches.approx_latency_quantiles,
    sketches.approx_hot_keys,
    sketches.approx_known_key_screen,
    links.linked_payment_groups,
    links.misrouting_reach,
    models.predict_booking_failure,
    models.predict_response_latency,
    models.forecast_request_volume,
    triage.cluster_dead_letters,
    service_streams.correlation_service_stream,
    service_streams.resume_from_snapshot_stream,
    relay.topic_to_topic_stream,
    correlator.correlate_stream,
    correlator.correlate_live_order_stream,
    correlator.pending_requests_stream,
    disorder.correlate_disordered_stream,
    expiry.expire_pending_stream,
    consumers.acknowledge_bookings_stream,
    consumers.land_confirmations_stream,
    consumers.upsert_payment_status_stream,
    loop.round_trip_stream,
    retries.dedupe_requests_stream,
    retries.retry_bursts_stream,
    monitors.throughput_windows_stream,
    monitors.failure_alerts_stream,
    monitors.trace_join_stream,
    archive.audit_consumed_stream,
)
JOBS = {job.__name__: job for job in _JOBS}

STREAMS = {
    "service": service_streams.CorrelationService,
    "topic_service": relay.TopicService,
    "rekeyer": relay.Rekeyer,
    "correlator": correlator.Correlator,
    "live_order_correlator": correlator.LiveOrderCorrelator,
    "disordered_correlator": disorder.DisorderedCorrelator,
    "expiring_correlator": expiry.ExpiringCorrelator,
    "acknowledger": consumers.Acknowledger,
    "confirmation_lander": consumers.ConfirmationLander,
    "payment_status_keeper": consumers.PaymentStatusKeeper,
    "request_deduplicator": retries.RequestDeduplicator,
    "burst_detector": retries.BurstDetector,
    "throughput_meter": monitors.ThroughputMeter,
    "failure_alerter": monitors.FailureAlerter,
    "trace_joiner": monitors.TraceJoiner,
    "archiver": archive.Archiver,
}
