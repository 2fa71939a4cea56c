-- needs: team_user_count, team_click_totals, most_active_teams
SELECT coalesce(u.team_id, c.team_id) AS team_id, coalesce(u.users_count, 0) AS members,
       coalesce(c.total_clicks, 0) AS total_clicks, r.rank
FROM team_user_count u FULL JOIN team_click_totals c ON u.team_id = c.team_id
LEFT JOIN most_active_teams r ON r.team_id = coalesce(u.team_id, c.team_id)
