-- uses: air_clean
SELECT * FROM air_clean
