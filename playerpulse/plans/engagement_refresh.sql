-- needs: user_profile, modelling_set, most_active_teams, chat_graph_vertices, chat_graph_edges, chat_rejects
SELECT 'user_profile' AS output, count(*) AS rows FROM user_profile
UNION ALL SELECT 'modelling_set', count(*) FROM modelling_set
UNION ALL SELECT 'most_active_teams', count(*) FROM most_active_teams
UNION ALL SELECT 'chat_graph_vertices', count(*) FROM chat_graph_vertices
UNION ALL SELECT 'chat_graph_edges', count(*) FROM chat_graph_edges
UNION ALL SELECT 'chat_rejects', count(*) FROM chat_rejects
