"""Message delivery that tolerates Spark task retries and recomputation.

Spark may rerun a task and discards a failed task's output, but sending is an irreversible side effect. Batches are
therefore staged before the first provider call, and a receipt is written to shared storage as each batch completes.
Retried tasks replay receipts instead of resending, and callers only receive persisted results.

Delivery is at-least-once: a crash can resend each sender's single in-flight batch. Avoiding those duplicates
requires a provider that honours idempotency keys.
"""
