from tremorlake.cli import main

main()
