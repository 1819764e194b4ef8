-- uses: silver_build
SELECT row_number() OVER () AS row_no, * FROM silver_build
