-- uses: route_stop_counts
-- Stops whose highest observation count is shared by two or more routes.
WITH best AS (
    SELECT stop_id, max(observation_count) AS observation_count FROM route_stop_counts GROUP BY stop_id
),
tied AS (
    SELECT b.stop_id, b.observation_count, list_sort(list(c.route_id)) AS tied_routes
    FROM best b JOIN route_stop_counts c ON c.stop_id = b.stop_id AND c.observation_count = b.observation_count
    GROUP BY 1, 2
)
SELECT stop_id, observation_count, tied_routes, tied_routes[1] AS chosen_route FROM tied WHERE len(tied_routes) >= 2
