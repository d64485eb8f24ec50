-- uses: air_answers, bundle_answers
SELECT batch_id, city, aqi, temperature FROM air_answers JOIN bundle_answers USING (batch_id, city)
