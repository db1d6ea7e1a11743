-- Next offset and messages handled per partition, for each of the two groups.
WITH m AS (
  SELECT * FROM order_events
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY broker_ts) = 1
), p AS (SELECT "partition", MAX("offset") + 1 AS position, COUNT(*) AS handled FROM m GROUP BY "partition"),
g AS (SELECT * FROM (VALUES ('orders-log-a'), ('orders-log-b')) t("group"))
SELECT g."group", p."partition", p.position, p.handled FROM p, g
