WITH RECURSIVE p AS (
  SELECT pay_id, order_id, source, ts, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY ts, pay_id) AS rn
  FROM payment_logs WHERE ts IS NOT NULL
), walk(order_id, rn, w_id, w_src, w_ts, partner) AS (
  SELECT order_id, rn, pay_id, source, ts, CAST(NULL AS BIGINT) FROM p WHERE rn = 1
  UNION ALL
  SELECT p.order_id, p.rn,
         CASE WHEN walk.w_id IS NOT NULL AND p.source <> walk.w_src AND p.ts <= walk.w_ts + 5000 THEN NULL ELSE p.pay_id END,
         CASE WHEN walk.w_id IS NOT NULL AND p.source <> walk.w_src AND p.ts <= walk.w_ts + 5000 THEN NULL ELSE p.source END,
         CASE WHEN walk.w_id IS NOT NULL AND p.source <> walk.w_src AND p.ts <= walk.w_ts + 5000 THEN NULL ELSE p.ts END,
         CASE WHEN walk.w_id IS NOT NULL AND p.source <> walk.w_src AND p.ts <= walk.w_ts + 5000 THEN walk.w_id END
  FROM walk JOIN p ON p.order_id = walk.order_id AND p.rn = walk.rn + 1
), steps AS (
  SELECT p.pay_id, p.order_id, p.source, p.ts, walk.partner AS back
  FROM p JOIN walk ON walk.order_id = p.order_id AND walk.rn = p.rn
), outcomes AS (
  SELECT s.pay_id, s.order_id, s.source, s.ts,
         coalesce(s.back, f.pay_id) AS partner_pay_id
  FROM steps s LEFT JOIN steps f ON f.back = s.pay_id
), labeled AS (
  SELECT pay_id, order_id, source, ts, partner_pay_id,
         CASE WHEN partner_pay_id IS NOT NULL THEN 'matched' WHEN source = 'app' THEN 'app_only' ELSE 'provider_only' END AS outcome
  FROM outcomes
)
SELECT pay_id, order_id, source, outcome, partner_pay_id FROM labeled
