-- Baseline rows that stay after the local date 2026-03-01: undated, or dated later.
select watch_id, scope, item from baselines where scope is null or scope > date '2026-03-01'
