-- uses: commitment_error_report
SELECT * FROM commitment_error_report WHERE error = 'DISCONTINUED EARLY'
