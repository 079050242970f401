WITH nodes AS (
    SELECT level, (string_split(channel, '_>>_') || ['null', 'null'])[1:level] AS tags,
           sum(credit) AS credit
    FROM (SELECT *, unnest(range(4)) AS level FROM path_steps WHERE converted)
    GROUP BY ALL
)
SELECT node.level, node.tags[1] AS utm_source, node.tags[2] AS utm_medium,
       node.tags[3] AS utm_campaign, node.credit, node.credit / parent.credit AS share
FROM nodes AS node JOIN nodes AS parent ON parent.tags = node.tags[1:greatest(node.level - 1, 0)]
