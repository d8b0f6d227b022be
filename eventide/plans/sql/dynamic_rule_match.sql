WITH p AS (
  SELECT click_id, user_name, url, ts,
         LAG(url) OVER w AS prev_url, LAG(click_id) OVER w AS prev_click_id
  FROM click_events
  WHERE user_name IS NOT NULL AND ts IS NOT NULL
  WINDOW w AS (PARTITION BY user_name ORDER BY ts, click_id)
), r AS (
  SELECT rule_id, action1, action2, effective_from,
         LEAD(effective_from) OVER (ORDER BY effective_from, rule_id) AS effective_to
  FROM action_rules
)
SELECT p.click_id, p.user_name, p.prev_click_id, r.rule_id
FROM p JOIN r
  ON make_timestamp(p.ts * 1000) >= CAST(r.effective_from AS TIMESTAMP)
 AND (r.effective_to IS NULL OR make_timestamp(p.ts * 1000) < CAST(r.effective_to AS TIMESTAMP))
WHERE p.prev_click_id IS NOT NULL AND p.prev_url = r.action1 AND p.url = r.action2
