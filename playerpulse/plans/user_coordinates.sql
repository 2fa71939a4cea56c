-- needs: user_profile
SELECT p.user_id, p.country, g.latitude, g.longitude
FROM user_profile p JOIN gazetteer g ON g.country = p.country
