-- uses: reconcile
SELECT * FROM reconcile
