WITH l AS (
  SELECT user_id, login_id, ip, ts, event_type,
         LAG(login_id, 2) OVER w AS id1, LAG(ip, 2) OVER w AS ip1, LAG(ts, 2) OVER w AS ts1, LAG(event_type, 2) OVER w AS e1,
         LAG(login_id, 1) OVER w AS id2, LAG(ip, 1) OVER w AS ip2, LAG(ts, 1) OVER w AS ts2, LAG(event_type, 1) OVER w AS e2
  FROM login_events WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, login_id)
), m AS (SELECT * FROM l WHERE e1 = 'fail' AND e2 = 'fail' AND event_type = 'fail')
SELECT user_id, id1 AS first_id,
       [{'login_id': id1, 'ip': ip1, 'ts': ts1}, {'login_id': id2, 'ip': ip2, 'ts': ts2}, {'login_id': login_id, 'ip': ip, 'ts': ts}] AS events
FROM m
