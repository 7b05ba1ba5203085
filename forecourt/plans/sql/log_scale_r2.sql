-- uses: fit_by_side
SELECT listings AS train_rows, r2 FROM fit_by_side WHERE side = 'train' AND scale = 'log'
