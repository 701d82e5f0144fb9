-- The rows of counts with the score and the explanation of their quakes_14d.
SELECT *,
       20 * ((quakes_14d > 0)::INT + (quakes_14d > 2)::INT + (quakes_14d > 5)::INT
             + (quakes_14d > 10)::INT) AS risk_score,
       format('{} earthquake{} (M>=2.5) detected in last 14 days',
              if(quakes_14d = 0, 'No', quakes_14d::VARCHAR), if(quakes_14d = 1, '', 's')) AS drivers
FROM counts
