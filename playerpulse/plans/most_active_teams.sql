-- needs: team_click_totals
SELECT CAST(row_number() OVER (ORDER BY total_clicks DESC, team_id ASC) - 1 AS INTEGER) AS rank, team_id, total_clicks
FROM team_click_totals WHERE team_id <> 0
