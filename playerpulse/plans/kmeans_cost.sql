-- needs: kmeans_assign
SELECT count(*) AS points, coalesce(sum(distance), 0.0) AS sum_distance,
       coalesce(sum(distance * distance), 0.0) AS sum_squared_distance
FROM kmeans_assign
