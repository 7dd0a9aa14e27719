-- uses: silver_build
SELECT * FROM silver_build
