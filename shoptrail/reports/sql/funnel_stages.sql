WITH stages AS (
    SELECT date, sum(page_views) AS initial, unnest([1, 2, 3, 4]) AS stage_order,
           unnest(['Page Views', 'Clicks', 'Add to Cart', 'Purchases']) AS stage,
           unnest([sum(page_views), sum(clicks), sum(adds_to_cart), sum(purchases)]) AS events
    FROM wh_funnel_metrics
    GROUP BY date
)
SELECT date, stage_order, stage, CAST(events AS BIGINT) AS events,
       if(initial = 0, 0, 100 * events / initial) AS pct_of_initial
FROM stages
